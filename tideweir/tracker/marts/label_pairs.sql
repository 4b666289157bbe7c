WITH tagged AS (
    SELECT DISTINCT _parent_id,
           translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tag
    FROM issues__labels
    WHERE trim(name, ' ') != ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM tagged)
SELECT a.tag AS label_a, b.tag AS label_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT _parent_id) FROM tagged) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a._parent_id = b._parent_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
