SELECT location, population FROM file_populations
