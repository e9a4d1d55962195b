SELECT pos, [[coalesce(l[s], 0)::DOUBLE FOR l IN lists] FOR s IN [1, 2]] AS x, y
FROM sound
WHERE split = 'train'
