SELECT k, feature, (SELECT count(*) FROM sound WHERE split = 'train') AS jets, scale
FROM fitted
WHERE k IN (8, 32, 150)
