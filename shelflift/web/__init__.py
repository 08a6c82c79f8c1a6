"""Web shop analytics: sign-ups, product views, orders and their traffic sources."""
