SELECT DISTINCT file_id, unnest({{ticker_list}}) AS ticker
FROM (SELECT file_id, requested AS tickers FROM download_files)
