"""Machine learning models trained on rentals and reservations."""
