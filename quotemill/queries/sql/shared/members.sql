SELECT DISTINCT list_id, unnest({{ticker_list}}) AS ticker FROM watchlists
