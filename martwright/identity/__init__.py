"""Identity resolution across CRM, order and clickstream data."""
