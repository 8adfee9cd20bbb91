"""Real-time sales and purchase turnover analytics over ERP change-data-capture feeds, on Spark."""
