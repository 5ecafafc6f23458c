-- uses: canonicalize_brands
WITH spelt_out AS (
    SELECT
        *,
        trim(month_label, ' ') AS label,
        CASE
            WHEN label SIMILAR TO '(?s)\d{4}-\d\d-\d\d.*' THEN label[:10]
            WHEN label SIMILAR TO '\d{4}-?\d\d' THEN label[:4] || '-' || label[-2:] || '-01'
            WHEN label SIMILAR TO '[a-zA-Z]{3}[- ]\d{4}' THEN label[-4:] || '-' || list_position(
                ['jan', 'feb', 'mar', 'apr', 'may', 'jun',
                 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                lower(label[:3])
            ) || '-01'
        END AS iso_date
    FROM finance_plans
)
SELECT
    scenario, partner, month_label, catalog_brand,
    if(iso_date[:4] <> '0000', date_trunc('month', try_cast(iso_date AS DATE))::DATE, NULL)
        AS month_start,
    units
FROM spelt_out LEFT JOIN canonicalize_brands ON origin = 'plan' AND raw_brand = partner
