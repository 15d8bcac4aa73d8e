"""DataFrame operators: ratings statistics, similarities and rating models."""
