"""Long-term climate reports: normals, spells, cycles and running balances."""
