"""Change history of todos and users across fetches."""
