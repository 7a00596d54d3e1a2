WITH pts AS (
    SELECT outcome, fold, score, sum(y) AS pos, sum(1 - y) AS neg FROM standin_predictions GROUP BY outcome, fold, score),
cum AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           sum(pos) OVER (PARTITION BY outcome, fold) AS P, sum(neg) OVER (PARTITION BY outcome, fold) AS N
    FROM pts WINDOW w AS (PARTITION BY outcome, fold ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
best AS (SELECT outcome, fold, max(P) AS P, max(N) AS N, max(tp * N - fp * P) AS j FROM cum GROUP BY outcome, fold),
thr AS (
    SELECT b.outcome, b.fold, b.P, b.N, CASE WHEN b.j > 0 THEN max(c.score) END AS t
    FROM best b JOIN cum c ON c.outcome = b.outcome AND c.fold = b.fold AND c.tp * c.N - c.fp * c.P = b.j
    GROUP BY b.outcome, b.fold, b.P, b.N, b.j)
SELECT t.outcome, t.fold,
       CASE WHEN t.P > 0 AND t.N > 0 THEN
           (sum(CASE WHEN s.y = 1 AND t.t IS NOT NULL AND s.score > t.t THEN 1 ELSE 0 END) / t.P
            + 1 - sum(CASE WHEN s.y = 0 AND t.t IS NOT NULL AND s.score > t.t THEN 1 ELSE 0 END) / t.N) / 2 END
           AS balanced_accuracy
FROM thr t JOIN standin_predictions s ON s.outcome = t.outcome AND s.fold = t.fold
GROUP BY t.outcome, t.fold, t.P, t.N, t.t
