SELECT * FROM ({{correlations}})
