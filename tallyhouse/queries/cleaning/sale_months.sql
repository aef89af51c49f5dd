-- uses: parsed_dates
SELECT *, strftime(date, '%Y-%m') AS year_month
FROM parsed_dates
