"""Column expressions shared by the jobs: text normalisation, IRIs, masks, bands, time."""
