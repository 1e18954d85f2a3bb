"""Markov chain model of vehicle movements between yards."""
