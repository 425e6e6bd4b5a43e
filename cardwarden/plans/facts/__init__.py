"""Plans that load dimension and fact tables."""
