"""Layer plans: cleaned tables, star schema, quality suites, reports and loads."""
