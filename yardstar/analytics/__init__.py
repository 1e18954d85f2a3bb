"""Fleet, yard, customer and billing analytics that need more detail than the star schema provides."""
