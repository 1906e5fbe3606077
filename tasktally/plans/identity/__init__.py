"""Entity resolution for accounts and todos, and imputation of missing user cities."""
