WITH train AS (SELECT *, count(*) OVER (PARTITION BY label) AS class_jets FROM sound
               WHERE split = 'train')
SELECT label, slot::INT AS slot, count(*) AS jets, count(*) / any_value(class_jets) AS occupancy,
    avg(j1_pt[pt_order[slot + 1]]) AS mean_pt, avg(j1_deltar[pt_order[slot + 1]]) AS mean_deltar
FROM train JOIN range(150) slots(slot) ON slot < multiplicity
GROUP BY label, slots.slot
