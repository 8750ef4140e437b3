WITH counted AS (
    SELECT plate, length(plate) AS size, count(*) AS n FROM plates WHERE plate IS NOT NULL GROUP BY 1
), blanked AS (
    SELECT plate, n, left(plate, cut - 1) AS head, substr(plate, cut + 1) AS tail
    FROM (SELECT *, unnest(generate_series(1, size)) AS cut FROM counted)
), pairs AS (
    SELECT a.plate AS one, b.plate AS other FROM blanked a JOIN blanked b USING (head, tail) WHERE a.plate <> b.plate
    UNION ALL
    SELECT a.plate, b.plate FROM blanked a JOIN counted b ON b.plate = a.head || a.tail
)
SELECT DISTINCT a.plate AS plate_a, b.plate AS plate_b, a.n AS vehicles_a, b.n AS vehicles_b
FROM pairs JOIN counted a ON a.plate = least(one, other) JOIN counted b ON b.plate = greatest(one, other)
