"""Column expressions for the physics, geometry and time arithmetic used by the operators."""
