"""Jobs over a dataset folder, composing the operators with their default parameters."""
