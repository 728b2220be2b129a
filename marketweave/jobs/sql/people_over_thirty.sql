SELECT name, age, city FROM people WHERE age > 30
