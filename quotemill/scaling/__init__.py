"""Window, join and graph operations that stay parallel under data skew."""
