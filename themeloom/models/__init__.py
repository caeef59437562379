"""Statistical models of returns, memberships and heat."""
