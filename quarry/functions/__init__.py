"""Column expressions and SQL functions: money, dates, calendars, log fields, tokens, statement shapes."""
