"""Jobs that compute technical indicators for every symbol."""
