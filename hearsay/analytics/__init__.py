"""Analytics on scored posts: reputation trends, sentiment drivers and author influence."""
