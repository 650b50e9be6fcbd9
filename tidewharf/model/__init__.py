"""The shipping data model: cleaned entities, SCD Type 2 histories, dimensions and facts."""
