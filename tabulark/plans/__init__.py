"""Jobs grouped by domain. In each package, ``jobs`` holds the entry points and ``sql`` the equivalent SQL queries."""
