"""Latent Dirichlet allocation (LDA) topic models: training, inference and inspection."""
