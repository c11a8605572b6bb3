SELECT site_id, richting, omschrijving FROM counter_directions
