FROM demand_forecasts
WHERE marketplace_name IN (
    'Zembrio-US', 'Zembrio-CA', 'Zembrio-MX', 'Zembrio-BR', 'Galvomart-US', 'Galvomart-CA',
        'Bidrook',
    'Korvel''s', 'Grovanta', 'Marlquist', 'Feirazul', 'Cartwisp', 'Tindro+', 'Clipvio'
)
