-- An aggregate: the first delta that is missing or not zero, or 0 if all are zero.
CASE WHEN count(*) FILTER (delta = 0) = 6 THEN 0
     ELSE arg_min_null(delta, k) FILTER (delta IS DISTINCT FROM 0) END
