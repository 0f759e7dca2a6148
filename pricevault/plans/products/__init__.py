"""Product analytics: activity, relistings, and models of categories, discounts and segments."""
