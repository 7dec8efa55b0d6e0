SELECT * FROM ({{long_files}})
