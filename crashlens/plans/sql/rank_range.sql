-- Makes ranked 3 to 5 by unit rows (NULL and NA are makes), with their rank.
SELECT VEH_MAKE_ID, count, rank FROM (
  SELECT VEH_MAKE_ID, count(*)::BIGINT AS count,
         CAST(row_number() OVER (ORDER BY count(*) DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS rank
  FROM units_use GROUP BY VEH_MAKE_ID
) WHERE rank BETWEEN 3 AND 5 ORDER BY rank
