"""Purchase attribution: last non-direct touch, customer journeys, multi-touch models and Markov removal effects."""
