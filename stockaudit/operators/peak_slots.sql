-- The fifteen slots with the most units (ties by weekday, hour).
SELECT * FROM (
-- include: peak_slots_all
) p
ORDER BY units DESC NULLS LAST, weekday, hour
LIMIT 15
