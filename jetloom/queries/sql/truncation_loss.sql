WITH ordered AS (SELECT label, multiplicity, list_reverse_sort(j1_pt)::DOUBLE[] AS pts FROM sound
                 WHERE split = 'train')
SELECT k, label, count(*) AS jets, count(*) FILTER (multiplicity > k) AS cut_jets,
    sum(k - len(pts[1:k])) / (k * count(*)) AS padding_share,
    avg(list_sum(pts[1:k]) / list_sum(pts)) AS mean_pt_kept
FROM ordered, (VALUES (8), (16), (32), (64), (150)) counts(k)
GROUP BY k, label
