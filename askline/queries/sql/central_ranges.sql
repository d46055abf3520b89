-- The central training ranges, in one row.
SELECT map(list(entry), list(q01)) AS low, map(list(entry), list(q99)) AS high
FROM training_profile WHERE kind = 'range'
