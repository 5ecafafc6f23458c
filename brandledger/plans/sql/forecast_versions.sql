SELECT *, (base_units + promo_units + seasonal_units)::DECIMAL(38, 4) AS weekly_units
FROM (
    SELECT
        *,
        coalesce(base_rate_overwrite, base_rate, 0) AS base_units,
        coalesce(promo_increase_overwrite, promo_increase, 0) AS promo_units,
        coalesce(seasonal_increase_overwrite, seasonal_increase, 0) AS seasonal_units,
        coalesce(effective_end_date - 1, DATE 'infinity') AS in_force_through
    FROM demand_forecasts
)
