"""Client dimensions, activity metrics and identity resolution. A client is one cookie on one site."""
