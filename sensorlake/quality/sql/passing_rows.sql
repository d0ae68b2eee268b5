-- The rows of $1 on days that pass the gate.
WITH present AS (SELECT DISTINCT run_date FROM $1)
SELECT *
FROM $1
WHERE run_date IN (SELECT run_date FROM (${day_verdicts($1, present)}) WHERE failed_checks = 0)
