WITH named AS (
    SELECT split, coalesce(class_name, 'other') AS class_name
    FROM split_rows LEFT JOIN classes USING (label)
),
counts AS (
    SELECT s AS split, c AS class_name, count(*) AS jets
    FROM named, unnest([split, 'all']) splits(s), unnest([class_name, 'all']) class_names(c)
    GROUP BY s, c
)
SELECT part.*, part.jets / whole.jets AS share
FROM counts part JOIN counts whole ON part.split = whole.split AND whole.class_name = 'all'
