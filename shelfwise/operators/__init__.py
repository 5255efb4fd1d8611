"""DataFrame -> DataFrame operators: cleaning, KPI views, quality checks,
reports, delivery checks, sketches and forecasting."""
