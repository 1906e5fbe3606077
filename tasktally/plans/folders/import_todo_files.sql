SELECT * FROM folder_todos
