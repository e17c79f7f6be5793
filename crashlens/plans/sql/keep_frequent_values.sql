-- Unit rows whose colour is among the ten most frequent other than NA.
WITH colors AS (
  SELECT VEH_COLOR_ID FROM units_use WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
)
SELECT CRASH_ID, UNIT_NBR, VEH_COLOR_ID FROM units_use WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colors)
