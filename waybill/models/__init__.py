"""Statistical models of deliveries, reviews and sellers."""
