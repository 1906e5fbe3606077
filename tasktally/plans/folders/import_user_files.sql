SELECT * FROM folder_users
