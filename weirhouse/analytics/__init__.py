"""Reports on users, subscriptions and song charts."""
