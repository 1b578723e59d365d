"""Single-pass estimates for logs too large to profile exactly. Only sketches are shuffled."""
