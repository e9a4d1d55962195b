WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY feature, side ORDER BY value * sign, pos, slot) AS place
    FROM padded_values, (VALUES ('high', -1), ('low', 1)) sides(side, sign)
    WHERE split = 'train' AND filled AND slot < 32 AND (side = 'high' OR NOT positive)
)
SELECT feature, side, place::INT AS place, value::FLOAT AS feature_value, source_file, source_row,
    slot::INT AS slot
FROM ranked JOIN sound USING (split, pos)
WHERE place <= 3
