WITH measured AS (
    SELECT a.o AS first, b.o AS second, count(*) AS jets,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
           corr(a.value, b.value), NULL) AS correlation
    FROM train_observables a JOIN train_observables b ON a.pos = b.pos AND a.o < b.o
    GROUP BY ALL
)
SELECT a.observable AS observable_a, b.observable AS observable_b, coalesce(jets, 0) AS jets,
    correlation
FROM known_observables a JOIN known_observables b ON a.o < b.o
LEFT JOIN measured ON first = a.o AND second = b.o
