WITH pts AS (
    SELECT outcome, fold, score, sum(y) AS pos, sum(1 - y) AS neg FROM standin_predictions GROUP BY outcome, fold, score),
cum AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           sum(pos) OVER (PARTITION BY outcome, fold) AS P, sum(neg) OVER (PARTITION BY outcome, fold) AS N
    FROM pts WINDOW w AS (PARTITION BY outcome, fold ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
best AS (
    SELECT outcome, fold, max(P) AS P, max(N) AS N,
           max(tp * N - fp * P) AS j
    FROM cum GROUP BY outcome, fold),
pick AS (
    SELECT c.outcome, c.fold, max(c.score) AS score FROM cum c JOIN best b USING (outcome, fold)
    WHERE c.tp * c.N - c.fp * c.P = b.j GROUP BY c.outcome, c.fold)
SELECT b.outcome, b.fold,
       CASE WHEN b.P > 0 AND b.N > 0 AND b.j > 0 THEN p.score END AS threshold,
       CASE WHEN b.P = 0 OR b.N = 0 THEN NULL WHEN b.j > 0 THEN c.tp / b.P ELSE 0.0 END AS sensitivity,
       CASE WHEN b.P = 0 OR b.N = 0 THEN NULL WHEN b.j > 0 THEN 1 - c.fp / b.N ELSE 1.0 END AS specificity
FROM best b JOIN pick p USING (outcome, fold) JOIN cum c ON c.outcome = b.outcome AND c.fold = b.fold AND c.score = p.score
