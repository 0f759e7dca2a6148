"""Exchange rates: feed staging, quote selection and USD conversion."""
