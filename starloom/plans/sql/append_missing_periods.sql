SELECT *, false AS is_new FROM stored_periods
UNION ALL
SELECT *, true FROM {time_dimension} ANTI JOIN stored_periods USING (time_id)
