-- The cleaned entries of the text in "tickers".
list_filter(
    list_transform(
        string_split(coalesce(tickers, ''), ','),
        lambda entry: upper(regexp_replace(entry, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))),
    lambda entry: entry <> '')
