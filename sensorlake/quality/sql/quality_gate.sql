WITH calendar AS (${history_calendar})
SELECT *
FROM (${check_results(readings, calendar)})
