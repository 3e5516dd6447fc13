"""Multilayer perceptrons, trained by backpropagation with momentum on squared error."""
