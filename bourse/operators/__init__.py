"""DataFrame-to-DataFrame analyses over listings, quotes and monthly records."""
