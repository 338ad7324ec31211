"""DataFrame-to-DataFrame operators: reports, maintenance, series, features, forecasting."""
