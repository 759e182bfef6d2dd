"""Jobs that derive category interest from service usage, ad clicks and shopping activity."""
