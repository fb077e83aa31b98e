"""DuckDB SQL equivalents of the rental queries, each named after its query function."""

FULL_NAME = "SELECT customer_id, first_name || ' ' || last_name AS customer_name, email FROM rental_customer"

_RENTALS_OF_KNOWN_FILMS = f"""
    ({FULL_NAME}) JOIN rental USING (customer_id) JOIN inventory USING (inventory_id) JOIN film USING (film_id)"""

CATEGORY_RENTALS = f"""(
    SELECT customer_id, film_id, unnest(list_distinct([lower(entry) FOR entry IN categories])) AS category
    FROM {_RENTALS_OF_KNOWN_FILMS})"""

_POSITION_BY_NAME = "row_number() OVER (ORDER BY lower(customer_name) NULLS FIRST, customer_id) AS position"

RENTALS_PER_CUSTOMER = f"""
    SELECT customer_id, customer_name AS name, count(*) AS number_of_total,
           row_number() OVER (ORDER BY count(*) DESC, customer_id) AS position
    FROM ({FULL_NAME}) JOIN rental USING (customer_id) GROUP BY customer_id, customer_name"""

CUSTOMERS_BY_FILM = f"""
    SELECT customer_id, min(title) AS film_title, customer_name, email, count(*) AS times_rented, {_POSITION_BY_NAME}
    FROM {_RENTALS_OF_KNOWN_FILMS} WHERE lower(title) = 'amber abacus'
    GROUP BY customer_id, customer_name, email"""

CUSTOMERS_BY_CATEGORY = f"""
    SELECT customer_id, min(entry) AS category_name, customer_name, email, {_POSITION_BY_NAME}
    FROM (SELECT *, unnest(categories) AS entry FROM {_RENTALS_OF_KNOWN_FILMS}) WHERE lower(entry) = 'action'
    GROUP BY customer_id, customer_name, email"""

CUSTOMER_FEATURES = f"""
    SELECT customer_id, customer_name, count(rental_id) AS total_rentals,
           count(DISTINCT inventory.film_id) AS unique_films,
           coalesce(sum(rental_rate)::DOUBLE / count(rental_rate), 0) AS avg_rental_rate,
           coalesce(total_rentals / nullif(unique_films, 0), 0) AS repeat_ratio
    FROM ({FULL_NAME}) LEFT JOIN rental USING (customer_id) LEFT JOIN inventory USING (inventory_id)
         LEFT JOIN film ON film.film_id = inventory.film_id
    GROUP BY customer_id, customer_name"""

CUSTOMER_CATEGORY_RENTALS = f"""
    SELECT category, customer_id, count(*) AS times_rented, count(DISTINCT film_id) AS unique_films
    FROM {CATEGORY_RENTALS} GROUP BY category, customer_id"""

SEARCH_CUSTOMERS = f"""
    SELECT search, customer_id, customer_name
    FROM (VALUES (' AN '), ('^1'), ('')) searches(search) JOIN ({FULL_NAME})
      ON regexp_matches(lower(customer_name), lower(trim(search)))
      OR regexp_matches(customer_id::TEXT, trim(search))"""

SQL_WITH_PARAMS = """
    SELECT wanted AS title, count(rental_id) AS rentals, count(DISTINCT customer_id) AS customers
    FROM (VALUES ('amber abacus'), ('AMBER ABACUS''S HEIR'), ('x'' OR ''1''=''1')) titles(wanted)
    LEFT JOIN (film JOIN inventory USING (film_id) JOIN rental USING (inventory_id))
           ON lower(film.title) = lower(wanted)
    GROUP BY wanted"""
