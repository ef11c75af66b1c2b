"""Market analyses covering size, structure, pricing, developers and success factors."""
