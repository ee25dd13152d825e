"""Jobs that score text by keywords and help editors improve the keyword lists."""
