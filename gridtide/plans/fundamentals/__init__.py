"""Analysis of how wind, solar and demand affect each hub's prices over one year."""
